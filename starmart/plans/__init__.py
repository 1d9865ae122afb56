"""Table builds and reports: silver cleaning, the gold star, analytics and layer loads."""
