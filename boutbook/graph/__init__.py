"""Graph analytics on the network of athletes and their opponents."""
