SELECT * FROM objections
