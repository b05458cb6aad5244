"""DataFrame operators: the call stage and response classification and decoding."""
