"""DataFrame transformations shared by the jobs: decode, score, alert, queue, label and deduplicate."""
