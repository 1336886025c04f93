"""DataFrame transforms and reports: cleaning, quality, activity, estimates,
lake listings, upload planning, and the executor-side file transfers."""
