"""Jobs over a data folder, each returning a DataFrame, and the batch applications."""
