"""Jobs: compositions of operators that produce the published tables and reports."""
