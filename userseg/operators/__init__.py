"""DataFrame to DataFrame steps: record filters, features, tag profiles, k-means."""
