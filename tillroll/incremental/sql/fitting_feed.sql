SELECT * FROM transaction_feed
WHERE (length(invoice_no) > 20 OR length(stock_code) > 20 OR length(customer_id) > 10) IS NOT TRUE
