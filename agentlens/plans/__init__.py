"""Reports and jobs built on the derived tables."""
