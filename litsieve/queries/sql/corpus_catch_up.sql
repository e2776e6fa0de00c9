SELECT * FROM caught_up
