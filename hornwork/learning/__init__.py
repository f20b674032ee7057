"""Models trained on the graph, its rules and human labels."""
