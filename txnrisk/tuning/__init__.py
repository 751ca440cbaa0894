"""Jobs that evaluate rule performance and the effect of alternative rule parameters."""
