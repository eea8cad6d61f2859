-- Each customer with city name and default address.
SELECT b.id, b.firstname, b.lastname, b.cityid, c.name AS city_name, b.addressid,
       a.street, a.building, a.flat
FROM buyer b LEFT JOIN city c ON c.id = b.cityid LEFT JOIN address a ON a.id = b.addressid
