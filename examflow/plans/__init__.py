"""The jobs: assessment scoring, rosters, codebook, events, recordings, crashes and checks.

Each module holds DataFrame-to-DataFrame steps and `run_*` entry points that take a Spark session
and a data folder, read the tables they need with declared schemas and return the result plan.
"""
