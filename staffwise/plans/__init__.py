"""The named jobs: typing, reports, checks, profiles, models and warehouse runs."""
