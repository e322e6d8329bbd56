"""ledgerline: banking and collateralized-lending analytics on Spark DataFrames."""
