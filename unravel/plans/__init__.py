"""Jobs: the statement model, the tables derived from it, and the document jobs."""
