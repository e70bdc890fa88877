"""Fleet jobs: plane status, utilization and schedules."""
