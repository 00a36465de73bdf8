"""DataFrame operators: reports, checks, client mutations, servicing and analytics."""
