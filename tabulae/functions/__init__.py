"""Column expressions shared by the jobs: bands, key normalisation, date ranges."""
