"""Table operations shared by the jobs."""
