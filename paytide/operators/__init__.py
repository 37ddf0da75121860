"""Set-based payroll operators: each takes DataFrames and returns a lazy DataFrame."""
