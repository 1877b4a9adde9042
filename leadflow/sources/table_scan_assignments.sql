SELECT * FROM assignments
