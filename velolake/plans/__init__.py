"""Feed specifications and the conform plans built from them."""
