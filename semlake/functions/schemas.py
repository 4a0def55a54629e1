"""Explicit schemas for the JSON documents inside definitions and responses.

No schema is inferred. Conventions that keep loosely typed documents usable:

* Numbers are read as ``double`` and cast afterwards, because ``1280.0``
  under an integer schema would be NULL.
* Values that are sometimes numbers and sometimes text (colour ids, term
  weights) are read as ``string``; Spark keeps the raw JSON text of a
  number there, so ``0.285`` stays exactly ``"0.285"``.
* Lists whose elements must survive one bad sibling (filters, page
  interactions) are read as ``array<string>`` and each element is parsed
  on its own.
* Fields that are JSON documents encoded as strings (``config``,
  ``filters``, linguistic ``content``) stay strings here and are parsed at
  the level that needs them.
"""

# A model field: {Property, Expression: {SourceRef: {Entity?, Source?}}}
REF = "struct<Property: string, Expression: struct<SourceRef: struct<Entity: string, Source: string>>>"

# A hierarchy level of a model field.
LEVEL = (
    "struct<Level: string, Expression: struct<Hierarchy: struct<Hierarchy: string, "
    "Expression: struct<SourceRef: struct<Entity: string, Source: string>>>>>"
)

AGG = f"struct<Expression: struct<Column: {REF}>>"

LITERAL = "struct<expr: struct<Literal: struct<Value: string>>>"

# One element of a filters list (report, page or visual level).
FILTER = (
    "struct<name: string, type: string, isHiddenInViewMode: boolean, "
    f"isLockedInViewMode: boolean, expression: struct<Column: {REF}, Measure: {REF}, "
    f"HierarchyLevel: {LEVEL}>>"
)

# report.json, top level.
REPORT = (
    "struct<config: string, filters: string, publicCustomVisuals: array<string>, "
    "resourcePackages: array<struct<resourcePackage: struct<name: string, type: double, "
    "items: array<struct<name: string, path: string, type: double>>>>>, "
    "sections: array<struct<name: string, displayName: string, ordinal: double, "
    "width: double, height: double, displayOption: double, config: string, filters: string, "
    "visualContainers: array<struct<x: double, y: double, z: double, width: double, "
    "height: double, config: string, filters: string>>>>>"
)

# The report-level config string.
REPORT_CONFIG = (
    "struct<bookmarks: array<struct<name: string, displayName: string, "
    "explorationState: struct<activeSection: string, sections: map<string, "
    "struct<visualContainers: map<string, struct<singleVisual: "
    "struct<display: struct<mode: string>>>>>>>>>>"
)

_FILL = (
    "struct<properties: struct<"
    "image: struct<image: struct<url: struct<expr: struct<ResourcePackageItem: "
    "struct<ItemName: string>>>>>, "
    "color: struct<solid: struct<color: struct<expr: struct<"
    "ThemeDataColor: struct<ColorId: string>, Literal: struct<Value: string>>>>>>>"
)

# A page's config string.
PAGE_CONFIG = (
    "struct<visibility: double, relationships: array<string>, "
    f"objects: struct<background: array<{_FILL}>, outspace: array<{_FILL}>, "
    f"displayArea: array<struct<properties: struct<verticalAlignment: {LITERAL}>>>>>"
)

# One page interaction (element of the page config's relationships list).
INTERACTION = "struct<source: string, target: string, type: string>"

SELECT = (
    f"struct<Column: {REF}, Measure: {REF}, HierarchyLevel: {LEVEL}, Aggregation: {AGG}, "
    f"SparklineData: struct<Measure: struct<Measure: {REF}, Aggregation: {AGG}>, "
    f"Groupings: array<struct<Column: {REF}>>>>"
)

# A visual container's config string.
VISUAL_CONFIG = (
    "struct<name: string, layouts: array<struct<position: struct<tabOrder: double>>>, "
    "singleVisualGroup: struct<isHidden: boolean>, "
    "singleVisual: struct<visualType: string, display: struct<mode: string>, "
    "showAllRoles: array<string>, "
    "projections: map<string, array<struct<queryRef: string, active: boolean>>>, "
    f"prototypeQuery: struct<From: array<struct<Name: string, Entity: string>>, Select: array<{SELECT}>>, "
    f"vcObjects: struct<title: array<struct<properties: struct<text: {LITERAL}>>>, "
    f"general: array<struct<properties: struct<altText: {LITERAL}>>>>, "
    f"objects: struct<data: array<struct<properties: struct<mode: {LITERAL}>>>>>>"
)

_NAMED = "struct<name: string>"

# model.bim
MODEL = (
    "struct<name: string, compatibilityLevel: double, model: struct<"
    "culture: string, defaultMode: string, directLakeBehavior: string, "
    "dataSources: array<struct<name: string, type: string, connection: string>>, "
    "expressions: array<struct<name: string, kind: string, expression: string>>, "
    "annotations: array<struct<name: string, value: string>>, "
    "tables: array<struct<name: string, isHidden: boolean, dataCategory: string, description: string, "
    "annotations: array<struct<name: string, value: string>>, "
    "columns: array<struct<name: string, dataType: string>>, "
    "measures: array<struct<name: string, expression: string>>, "
    "partitions: array<struct<name: string, mode: string, query: string>>, "
    "hierarchies: array<struct<name: string, levels: array<struct<name: string, column: string>>>>, "
    "calculationGroup: struct<calculationItems: array<struct<name: string, expression: string>>>>>, "
    "relationships: array<struct<name: string, fromTable: string, fromColumn: string, "
    "toTable: string, toColumn: string>>, "
    "roles: array<struct<name: string, modelPermission: string, members: array<struct<memberName: string>>, "
    "tablePermissions: array<struct<name: string, filterExpression: string>>>>, "
    f"perspectives: array<struct<name: string, tables: array<struct<name: string, "
    f"columns: array<{_NAMED}>, measures: array<{_NAMED}>, hierarchies: array<{_NAMED}>>>>>, "
    "cultures: array<struct<name: string, translations: array<struct<table: string, object: string, "
    "caption: string>>, linguisticMetadata: struct<content: string>>>>>"
)

# Linguistic metadata document of one culture.
LINGUISTIC = (
    "struct<Language: string, Entities: map<string, struct<"
    "Definition: struct<Binding: struct<ConceptualEntity: string, ConceptualProperty: string>>, "
    "Terms: array<map<string, struct<Type: string, State: string, Weight: string, "
    "LastModified: string>>>>>>"
)

# Service response bodies.
LAKEHOUSE_BODY = (
    "struct<id: string, displayName: string, properties: struct<oneLakeTablesPath: string, "
    "oneLakeFilesPath: string, sqlEndpointProperties: struct<connectionString: string, "
    "id: string, provisioningStatus: string>>>"
)

TABLE_LISTING_BODY = (
    "struct<data: array<struct<type: string, name: string, location: string, format: string>>, "
    "continuationToken: string>"
)

STORAGE_ACCOUNTS_BODY = "struct<value: array<struct<id: string, name: string, isEnabled: boolean>>>"
