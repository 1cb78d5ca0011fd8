"""The café sales flow (bronze -> silver -> gold) and jobs that run its steps over stored tables."""
