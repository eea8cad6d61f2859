-- Basket lines priced differently from the current menu.
SELECT b.orderid, b.mealid, b.quantity, b.positionprice, m.price
FROM basket b JOIN meal m ON m.id = b.mealid
WHERE b.positionprice IS NOT NULL AND m.price IS NOT NULL AND b.positionprice <> m.price
