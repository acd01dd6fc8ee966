"""The analyses, as functions from de-duplicated DataFrames to DataFrames."""
