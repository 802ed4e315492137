"""Fixed vocabulary of the typed disease / drug graph.

These values are part of the stored formats: the ordinal of a vertex type
in saved files, the edge kinds, the display colours used in GraphML, and
the GraphML key declarations.  Changing them breaks files written earlier.
"""

# Vertex type names, in ordinal order: the ordinal stored in saved vertex
# files is the position in this tuple (0 = Disease, 1 = Drug).
DISEASE = "Disease"
DRUG = "Drug"
TYPE_NAMES = (DISEASE, DRUG)

# Edge kinds ("attr"): 1 = a disease treated by a drug, 2 = a drug interacting
# with another drug.
TREATS = 1
INTERACTS = 2

# Display colours (r, g, b) of exported vertices: drugs red, diseases blue.
TYPE_COLOURS = {
    DRUG: (255, 0, 0),
    DISEASE: (0, 0, 255),
}

# Label shared by every node written to a graph store, and the relationship
# type that joins them.
STORE_NODE_LABEL = "Vertex"
STORE_RELATIONSHIP = "EDGE"

# Names of the two raw edge lists and of their code columns.
TREATS_LIST = "treats"
INTERACTS_LIST = "interacts"
