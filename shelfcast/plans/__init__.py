"""End-to-end plans and jobs composed from the operators."""
