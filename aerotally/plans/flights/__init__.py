"""Flight and route jobs: distances, durations and flight phases."""
