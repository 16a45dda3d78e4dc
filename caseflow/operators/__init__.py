"""DataFrame transformations that take their inputs and the current time as arguments."""
