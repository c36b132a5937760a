"""Common words of English, German, French and Spanish, from which usual letter pairs are learned."""

COMMON_WORDS = (
    "about access account accountability accommodation according achievement acknowledgement active additional "
    "address administration administrator advertisement after against agreement algorithm alternative always "
    "amount analysis announcement answer any application approximately architecture argument array artist "
    "assignment association attachment attribute authentication automatically available average backend "
    "background balance because before behaviour between binary black block board body boolean both bottom "
    "bracket branch browser buffer builder business button bytes cache calculation callback cancel category "
    "certificate challenge change channel characteristics check child choice circumstances city class client "
    "cloud collection color column command comment commitment communication community company comparison "
    "compatibility compiler complete component comprehensive computer concentration condition conference "
    "configuration confirmation congratulations connection consequently consideration constructor consumer "
    "container content context contribution controller conversation cookie copy count country create credentials "
    "cross currency current customer data database date debug decision declaration default definition delete "
    "democracy department dependencies deployment description design detail development device dictionary "
    "different digital directory disable discovery discrimination distribution document domain double download "
    "dynamic early editor education effective element embedded employee enable encoding encryption energy engine "
    "enough entertainment entrepreneurship environment equivalent error establishment event every example "
    "exception exchange execution exist experience explanation export expression extension external factory "
    "failure family feature field figure file filter finance first flight float folder follow format forward "
    "framework frequency friend from function fundamental further future general generation global government "
    "graph great group guarantee guide handler hardware have header health height hidden history holder home "
    "hospital house however identification identity image implementation import improvement include independent "
    "index individual industry information infrastructure initialize input insert instance institution "
    "instruction insurance integration intelligence interest interface internal international interpretation "
    "investigation invoice issue item iterator job join journal justice keep keyboard knowledge label language "
    "large launch layer leadership learning length letter level library license light limit listener little load "
    "local location logger login machine maintenance make management manager manufacturer market master match "
    "material maximum measure medical member memory message metadata method metric middle migration minimum "
    "mobile model module money monitor month movement multiple music name national navigation network never next "
    "normal notification number object observation offset online only open operation operator opportunity option "
    "order organization original other output override owner package page parameter parent parser partition party "
    "password path pattern payment people performance permission person personality philosophy photography "
    "physical picture platform player plugin point policy political pool popular position possible power practice "
    "prefix presentation previous price primary principle print private problem process product production "
    "professional profile program project property protection protocol provider proxy public publisher purchase "
    "quality query question queue quick random range rather reader reason receive recommendation record recovery "
    "reference register registration relationship release remote render replace report repository request "
    "requirements research reset resource response responsibility result return review right role root route rule "
    "safety sample scale schedule schema school science scope screen search second section security selection "
    "send sequence serializer server service session setting shadow share shell should simple single size small "
    "social society software solution something source space special specification standard start state statement "
    "static statistics status still storage store stream string strong structure student style subject "
    "subscription success summary supplier support switch symbol system table target task team technology "
    "telecommunications template temporary test text their theory there these thing think third thought thread "
    "through throughout ticket time timeout timestamp title together tomorrow total traffic transaction "
    "transformation transport treatment trigger type under understanding unfortunately union unique university "
    "unknown until update upload user utility validation value variable vector vehicle verification version very "
    "video view virtual visible voice wait warehouse warning water weather website weight welcome what when where "
    "whether which while white widget width window with without word work worker workflow world would wrapper "
    "write writer yellow yesterday young zone abhängig abteilung anforderung anmeldung arbeitsgemeinschaft "
    "aufenthaltsgenehmigung ausbildung bedienungsanleitung benutzer berechtigung beschreibung betriebssystem "
    "bundesregierung bundesrepublik datenschutz einstellung entwicklung erfahrung ergebnis forschung freundschaft "
    "geburtstag gemeinde genossenschaft geschichte geschwindigkeitsbegrenzung gesellschaft gesundheit "
    "gewerkschaft grundlage haftpflichtversicherung hauptbahnhof kennwort krankenhaus kreuzung landwirtschaft "
    "lebensmittel leistung mitglieder nachricht oberfläche passwort rechtsanwalt regelung schlüssel schule "
    "selbstverständlich sicherheit sprache staatsangehörigkeit straße umwelt unternehmen unterstützung "
    "veranstaltung verantwortung verbindung verfügung vergangenheit verschlüsselung versicherung verwaltung "
    "vorstellung wahrscheinlichkeit wirtschaft wissenschaft wohnung zeitung zugang zusammenarbeit zwischen "
    "accompagnement actuellement anticonstitutionnellement apprentissage aujourd'hui beaucoup bibliothèque "
    "caractéristiques chiffrement compréhension connaissance constitution développement entreprise environnement "
    "établissement exceptionnellement fonctionnement gouvernement heureusement immédiatement investissement "
    "jusqu'à mouvement naturellement nouveau particulièrement pourquoi quelque questionnaire renseignement "
    "représentation toujours utilisateur vraisemblablement administración agradecimiento almacenamiento "
    "aproximadamente ayuntamiento características comportamiento conocimiento contraseña correspondiente "
    "desarrollo desafortunadamente descubrimiento electrodomésticos empresa enfermedad establecimiento "
    "funcionamiento inmediatamente investigación mantenimiento mucho necesariamente pensamiento procedimiento "
    "quien reconocimiento responsabilidad siguiente trabajador usuario "
)
