"""Customer jobs: itineraries, spending and identity resolution."""
