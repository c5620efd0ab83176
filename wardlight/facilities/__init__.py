"""Build the clean facility dimension from the manually entered site directory."""
