"""Reports, estimates and models built on the cleaned scale readings."""
