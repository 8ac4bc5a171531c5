"""DataFrame operators: features, sampling, metrics, images and the network."""
