SELECT * FROM merchant_profiles
