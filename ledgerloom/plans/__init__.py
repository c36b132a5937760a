"""Plans: how operators are wired into builds, publications and jobs."""
