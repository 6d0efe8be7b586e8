SELECT * FROM securities
