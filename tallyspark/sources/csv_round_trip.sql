-- Shoppers as stored.
SELECT * FROM shoppers
