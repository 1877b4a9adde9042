SELECT * FROM demos
