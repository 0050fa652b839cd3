"""Research tables over settled price bars: comparisons, indicators, summaries and option volatilities."""
