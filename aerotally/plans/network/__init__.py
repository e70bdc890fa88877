"""Route network analysis: connections, shortest paths and airport centrality."""
