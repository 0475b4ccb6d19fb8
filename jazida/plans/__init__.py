"""The layered models, from staging through silver to gold, and the batch job that builds them."""
