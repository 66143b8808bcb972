"""Read-only reports over scored tweets and over the raw inputs."""
