"""DataFrame-to-DataFrame operators of the tracking pipeline."""
