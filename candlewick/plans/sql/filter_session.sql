SELECT * FROM deals WHERE hour(moment) * 60 + minute(moment) >= 600 AND hour(moment) * 60 + minute(moment) < 1080
