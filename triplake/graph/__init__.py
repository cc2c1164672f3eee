"""Graph algorithms on the trip network, with zones as nodes and trip flows as edges."""
