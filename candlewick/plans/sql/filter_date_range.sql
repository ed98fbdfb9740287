SELECT * FROM deals WHERE moment >= TIMESTAMP '2023-01-01' AND moment < TIMESTAMP '2024-01-01'
