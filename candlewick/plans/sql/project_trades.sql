SELECT event_type AS symbol, ts AS moment, event_id AS id_deal, CAST(value AS DECIMAL(15,4)) AS price_deal FROM events
