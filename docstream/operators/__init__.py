"""DataFrame-to-DataFrame operators on message logs and document collections."""
