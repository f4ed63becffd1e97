SELECT * FROM customer_profiles
