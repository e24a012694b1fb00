"""DataFrame plans for the fleet jobs: series selection, submission, scoring and tracking."""
