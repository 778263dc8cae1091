"""Source preprocessing before the warehouse load: balances, indicators and meat supply."""
