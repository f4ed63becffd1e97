SELECT * FROM payment_transactions
