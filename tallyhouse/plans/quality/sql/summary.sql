SELECT * FROM pass_rates
