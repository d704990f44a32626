SELECT * FROM stored_products
WHERE NOT list_has_any([stock_code, description], ['POSTAGE', 'Manual', 'DOTCOM POSTAGE'])
