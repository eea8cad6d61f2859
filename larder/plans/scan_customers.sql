-- The customer table as stored, in declared column order.
SELECT id, firstname, lastname, phone, addressid, cityid FROM buyer
