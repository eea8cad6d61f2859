-- One row per distinct order id.
SELECT DISTINCT * FROM food_order
