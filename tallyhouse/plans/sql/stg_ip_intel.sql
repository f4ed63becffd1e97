SELECT * FROM ip_intelligence
