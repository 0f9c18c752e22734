"""Models trained on the logs and the graph, each with a holdout evaluation metric."""
