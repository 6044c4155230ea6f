"""Models trained on the star schema. Training uses all trips and runs entirely on the cluster."""
