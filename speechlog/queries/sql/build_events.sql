SELECT * FROM logged_calls
