"""Data quality reports on input problems and their effect on the star schema."""
