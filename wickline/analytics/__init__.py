"""Reports, backtests and models built on candles and signals."""
