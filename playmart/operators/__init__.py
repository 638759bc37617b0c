"""DataFrame-to-DataFrame operators shared by the warehouse jobs."""
