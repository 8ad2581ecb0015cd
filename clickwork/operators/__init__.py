"""Analytics operators over click and payment DataFrames."""
