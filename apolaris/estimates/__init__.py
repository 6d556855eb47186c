"""Approximate queries using sketches and sampling, with bounded cost and documented error."""
