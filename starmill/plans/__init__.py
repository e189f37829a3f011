"""The warehouse's models and the jobs that build, load, check and report on them."""
